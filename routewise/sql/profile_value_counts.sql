SELECT division, count(*)::BIGINT AS lines FROM order_lines WHERE division IS NOT NULL
GROUP BY division ORDER BY lines DESC, division
