"""Sales, menu and labor reports on top of the marts."""
