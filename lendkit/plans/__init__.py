"""Jobs that build, load and update the star schema."""
