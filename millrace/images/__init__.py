"""Image loading, filtering and model training. Each image is a row of `path`, `height`, `width` and RGB `pixels`."""
