"""Discovery and ingestion of portal data: directory listings, archives and registry files."""
