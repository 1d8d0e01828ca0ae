"""Column-level helpers: regex dialect handling, time slots, dates and text."""
