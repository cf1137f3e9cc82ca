"""Results that are kept up to date while their input arrives."""
