"""Predictive models trained on the stage history."""
