"""Heart exams: profiling, feature preparation, and classifier comparison."""
