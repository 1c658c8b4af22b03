"""Driver performance and its effect on delivery outcomes."""
