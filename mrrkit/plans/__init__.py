"""Named jobs over a source location, and the full mart refresh."""
