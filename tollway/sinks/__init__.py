"""Writers for result folders."""
