"""Additional analyses of the cells and the mart: areas, subgroups, comparisons, methodology and disclosure risk."""
