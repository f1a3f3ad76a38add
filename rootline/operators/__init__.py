"""DataFrame transformations that implement the hierarchy logic, independent of paths and file formats."""
