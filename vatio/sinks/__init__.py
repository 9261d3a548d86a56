"""Writers: the versioned context store, point and reject tables, quarantines, text export."""
