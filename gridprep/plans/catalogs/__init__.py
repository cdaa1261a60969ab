"""Bus, line, plant and battery catalogs."""
