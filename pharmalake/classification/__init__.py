"""Drug classification: therapeutic classes, daily doses, diseases and quality measure value sets."""
