"""Business rules as DataFrame transformations, independent of storage paths and table writes."""
