"""Station and route performance analyses."""
