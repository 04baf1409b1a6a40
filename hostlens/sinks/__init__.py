"""Writers for the jobs' outputs: documents, line-protocol points."""
