"""Writers for the relational review table, the wide store, quarantine and files."""
