"""DataFrame-to-DataFrame operators: cleaning, spend, features, labels, model and reports."""
