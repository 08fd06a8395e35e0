"""Turn periodic full dumps of a register into queryable history with PySpark."""
