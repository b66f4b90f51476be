"""Drivers, tire compounds, events and laps parsed from sectioned race logs."""
