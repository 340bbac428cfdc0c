"""Healthcare providers: hospital cost reports and covered entities in the 340B drug discount programme."""
