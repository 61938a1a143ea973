"""Writers: CSV reports, JSON Lines, versioned snapshot tables, search documents."""
