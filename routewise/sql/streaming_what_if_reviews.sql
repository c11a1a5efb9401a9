{order_what_if}
