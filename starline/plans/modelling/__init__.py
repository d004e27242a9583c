"""Small statistical models fitted to the stored hires."""
