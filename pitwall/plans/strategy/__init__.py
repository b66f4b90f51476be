"""Tire, fuel, damage and pit stop analysis based on the car event feed."""
