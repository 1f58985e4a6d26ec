"""Reusable, skew-resistant DataFrame transformations. None sends all rows of a hot key to a single task."""
