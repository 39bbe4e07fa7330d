"""The preference model, its applications and evaluation, and smaller predictive models."""
