"""Driving and charging analytics."""
