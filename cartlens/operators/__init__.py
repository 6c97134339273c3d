"""DataFrame-to-DataFrame operators: cleaning, sessions, reports, features, models and evaluation."""
