"""Ship passengers: cleaning, profiling, and survival prediction."""
