"""Predictions from models trained on the offer history."""
