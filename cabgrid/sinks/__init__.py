"""Writers for lake folders and catalog tables."""
