"""Writers for files, catalog tables and external SQL warehouses."""
