"""Predictive models for buyers and devices, each evaluated on a held-out time period."""
