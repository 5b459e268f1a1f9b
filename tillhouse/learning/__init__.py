"""Models trained on the sales history. Predictive models include evaluation metrics for a holdout period."""
