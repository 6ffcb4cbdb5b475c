SELECT product_id, coalesce(category_name_en, category_name_pt, 'unknown') AS category, COLUMNS('_(g|cm)$')
FROM stg_products
LEFT JOIN stg_category_translation USING (category_name_pt)
