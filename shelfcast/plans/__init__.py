"""End-to-end batch jobs. Each reads from and writes to the paths it is given; ``shelfcast.cli`` runs them."""
