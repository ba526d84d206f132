"""DataFrame operators: cleaning, roll-ups, feature engineering, profiling, evaluation and inventory planning."""
