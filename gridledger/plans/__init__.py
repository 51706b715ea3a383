"""Layer builders, reports and analyses as DataFrame-to-DataFrame functions."""
