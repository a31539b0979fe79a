"""Passenger data cleaning, profiling and survival prediction."""
