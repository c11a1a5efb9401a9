{clean_order_lines}
