"""Film rental reporting over rentals, payments, inventory, films, customers and stores."""
