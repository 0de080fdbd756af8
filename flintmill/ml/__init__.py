"""Feature preparation, model training, tuning and evaluation on top of MLlib."""
