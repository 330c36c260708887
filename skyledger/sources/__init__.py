"""Reading image files, headers, solver sidecars and catalog snapshots."""
