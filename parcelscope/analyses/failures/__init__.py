"""First-attempt failures by reason, location and time, and the cost of reattempts."""
