"""Government plans: goal hierarchies whose leaf nodes are the projects tracked by the portal."""
