SELECT count(DISTINCT {'c': city, 's': state_province, 'r': country_region})::BIGINT AS places,
       count(DISTINCT state_province)::BIGINT AS states
FROM order_lines
