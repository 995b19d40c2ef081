"""Sessions, file systems and the shared scratch space that all other layers rely on."""
