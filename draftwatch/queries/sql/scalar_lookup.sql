SELECT attribute_values.*
FROM attribute_values
JOIN vault_attributes USING (attribute_id)
WHERE lower(rtrim(name, ' ')) = 'п_разраб'
