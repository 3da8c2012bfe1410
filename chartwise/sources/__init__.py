"""Table access, the crosswalk loader and CSV sources and sinks."""
