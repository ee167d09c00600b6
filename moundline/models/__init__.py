"""Feature tables, predictive models and their evaluation."""
