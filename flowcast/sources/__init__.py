"""Reading feed tables, request templates and archives; storing compacted feeds."""
