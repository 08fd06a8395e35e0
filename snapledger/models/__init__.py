"""Machine learning jobs on register data: party entity resolution, type harmonization and sale prediction."""
