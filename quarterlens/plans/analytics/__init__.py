"""Growth, state and above-average analyses of the stored expenses."""
