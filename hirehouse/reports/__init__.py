"""Reports on hiring stages, openings, recruiters, candidates, staff and warehouse usage."""
