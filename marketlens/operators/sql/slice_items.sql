SELECT i.* FROM mitems i WHERE i.order_id IN (SELECT order_id FROM morders)
