"""DataFrame-to-DataFrame operators: positions, encoders, matrices, images, networks."""
