SELECT * FROM shadow_scoring WHERE model_id = 'champion'
