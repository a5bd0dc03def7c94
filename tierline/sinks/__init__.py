"""Writers for catalog tables, exported files and the file archive."""
