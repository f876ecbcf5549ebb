SELECT product_id,
       CASE WHEN product_category_name IS NULL OR trim(product_category_name, ' ') = ''
            THEN 'unknown' ELSE product_category_name END AS product_category_name,
       product_name_length, product_description_length, product_photos_qty, product_weight_g,
       product_length_cm, product_height_cm, product_width_cm
FROM products
