"""Multi-step catalog jobs: ingest, and the named jobs over an archive folder."""
