"""Domain transformations, implemented as DataFrame-to-DataFrame functions that write no outputs."""
