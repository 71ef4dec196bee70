"""Array kernels that process a single bounded batch or group within a task."""
