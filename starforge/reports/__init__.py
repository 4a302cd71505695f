"""Reports for registrars and teaching staff, built on the clean layer."""
