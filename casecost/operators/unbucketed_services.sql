SELECT service_type, service_code, label FROM services WHERE label NOT IN ('VALOR HOSPITAL', 'PERNOITE', 'ANESTESISTA')
