-- with: _crm
SELECT * FROM product_events WHERE coalesce(is_test_event, 0) = 0
