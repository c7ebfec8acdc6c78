"""Request log analyses, implemented as DataFrame transformations."""
